"""Email address syntax check and normalisation for sign-ups and logins.

The rule set is a documented subset of the usual address grammar:

* exactly one '@';
* a local part of 1 to 64 characters, none of them white space, control
  characters or ( ) < > [ ] : ; , " \\, not starting or ending with '.' and
  without '..';
* a domain of two or more '.'-separated labels, each 1 to 63 ASCII letters,
  digits or '-', not starting or ending with '-', the last label starting with
  a letter.

Normalisation keeps the local part as typed and lower-cases the domain only,
so 'Ann@Example.COM' and 'Ann@example.com' are one address while
'ann@example.com' is another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a local part may not contain: separators (\p{Z}), control
# characters (\p{Cc}) and the specials ( ) < > [ ] : ; , " \.
LOCAL_PART = r'\A[^\p{Z}\p{Cc}()<>\[\]:;,"\\]{1,64}\z'
DOMAIN = (
    r"\A[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
    r"(\.[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?)+\z"
)
LAST_LABEL = r"\.[A-Za-z][^.]*\z"


def email_local(email: Column) -> Column:
    return F.substring_index(email, "@", 1)


def email_domain(email: Column) -> Column:
    return F.substring_index(email, "@", -1)


def email_is_valid(email: Column) -> Column:
    """True when the address follows the rule set above; false for null."""
    local = email_local(email)
    domain = email_domain(email)
    one_at = F.size(F.split(email, "@", -1)) == 2
    check = (
        one_at
        & local.rlike(LOCAL_PART)
        & ~local.startswith(".")
        & ~local.endswith(".")
        & ~local.contains("..")
        & domain.rlike(DOMAIN)
        & domain.rlike(LAST_LABEL)
    )
    return F.coalesce(check, F.lit(False))


def email_normalized(email: Column) -> Column:
    """Local part unchanged, '@', domain in lower case; null when not valid."""
    return F.when(
        email_is_valid(email),
        F.concat(email_local(email), F.lit("@"), F.lower(email_domain(email))),
    )
