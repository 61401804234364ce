"""Link analysis and watchlists: find the parties connected to warned accounts, and how they are linked."""
