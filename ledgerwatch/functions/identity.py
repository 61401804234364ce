"""Column expressions for identifiers, birth dates and contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.text import blank_if_null, matches, is_in

# Regex patterns for well-formed values.
ACCOUNT_FORMAT = "[0-9]{12}"
CUSTOMER_ID_FORMAT = "[A-Z][0-9]{9}|[A-Z]{2}[0-9]{8}"
BIRTH_DATE_FORMAT = "[0-9]{8}"
MOBILE_FORMAT = "09[0-9]{8}"

# Placeholder values that staff enter when a customer has no phone or email.
PHONE_PLACEHOLDERS = ("", "0", "9999999999")
EMAIL_PLACEHOLDERS = ("", "N")


def surrogate_key(*columns: str) -> Column:
    """Return the uppercase SHA-256 hex digest of the pipe-delimited columns, treating nulls as empty strings."""
    return F.upper(F.sha2(F.concat_ws("|", *map(blank_if_null, columns)), 256))


def branch_prefix(column: str) -> Column:
    """Extract the leading branch number from an account number or branch code."""
    return F.substring(column, 1, 6)


def derive_age(birth_date: str, as_of_date: str, *, exact: bool = False) -> Column:
    """Compute age as the difference in calendar years. If ``exact``, subtract one before that year's birthday.

    Any eight-digit birth date is accepted because the master data includes dates with an unknown month or day.
    """
    age_sql = f"year({as_of_date}) - int(left({birth_date}, 4))"
    if exact:
        age_sql += f" - int(month({as_of_date}) * 100 + day({as_of_date}) < int(right({birth_date}, 4)))"
    return F.when(matches(birth_date, BIRTH_DATE_FORMAT), F.expr(age_sql))


def normalize_stored_phone(column: str) -> Column:
    return F.when(~is_in(column, PHONE_PLACEHOLDERS), F.lower(column))


def normalize_stored_email(column: str) -> Column:
    return F.when(~is_in(column, EMAIL_PLACEHOLDERS), F.lower(column))


def normalize_entered_phone(column: str) -> Column:
    """Strip dashes and spaces from a phone number entered online. Return null unless it is a mobile number."""
    digits = F.translate(column, "- ", "")
    return F.when(digits.rlike(rf"^{MOBILE_FORMAT}\z"), digits)
