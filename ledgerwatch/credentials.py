"""Keys and passwords, read from the submitting process's environment variables. There are no defaults."""

from __future__ import annotations

import os


class MissingSecretError(RuntimeError):
    """Raised when a required key or password is not set."""


def _require_env(var_name: str, description: str) -> str:
    value = os.environ.get(var_name)
    if not value:
        raise MissingSecretError(
            f"Set the environment variable {var_name} to {description}."
        )
    return value


def get_storage_key() -> str:
    return _require_env(
        "LEDGERWATCH_KEY", "the secret under which identifiers are stored"
    )


def get_next_storage_key() -> str:
    return _require_env(
        "LEDGERWATCH_NEXT_KEY", "the secret to which stored identifiers are to be moved"
    )


def get_storage_keys() -> tuple[str, ...]:
    """Return the key used for writes and, during key rotation, the old key that some tables may still use."""
    return (
        (get_next_storage_key(), get_storage_key())
        if os.environ.get("LEDGERWATCH_NEXT_KEY")
        else (get_storage_key(),)
    )


def get_notice_sender_key() -> str:
    return _require_env(
        "LEDGERWATCH_NOTICE_KEY", "the AES key of the system that sends alert notices"
    )


def get_notice_database_url() -> str:
    return _require_env(
        "LEDGERWATCH_NOTICE_URL",
        "the JDBC URL, with its login, of the database that holds alert notices",
    )


def archive_password(feed: str) -> str:
    return _require_env(
        f"LEDGERWATCH_PASSWORD_{feed.upper()}", f"the password of the {feed} archives"
    )
