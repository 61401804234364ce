"""Writers for date-partitioned tables, progress logs and export files."""
