"""Masking of personal data and secrets in recorded event payloads.

All patterns run as JVM regular expressions inside `regexp_replace`, so
redaction stays in whole-stage code generation with no Python in the path.
The replacement text matches none of the patterns, so redacting twice equals
redacting once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "[REDACTED]"

# E-mail address: a maximal run of letters, digits and ._%+- (so the match
# starts where the run starts, which also keeps the scan linear on long runs),
# '@', then letters, digits, dots and hyphens ending in a dot and two or more letters.
EMAIL_PATTERN = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# API token: 'tok_' and the run of letters and digits after it.
TOKEN_PATTERN = r"tok_[A-Za-z0-9]+"
# Card number: 16 digits, either consecutive or four groups of four joined by
# single spaces or hyphens, not part of a longer digit run. The pattern opens
# with its first digit and then checks the character before it, so positions
# that are not digits are skipped without a lookbehind.
CARD_PATTERN = r"[0-9](?<![0-9][0-9])(?:[0-9]{15}|[0-9]{3}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4})(?![0-9])"
# Each pattern runs only on payloads holding this literal, found by a byte search.
GUARDS = {EMAIL_PATTERN: "@", TOKEN_PATTERN: "tok_"}
# Password inputs are recognised by this attribute pair in the payload ...
PASSWORD_MARKER = '"attr":"password"'
# ... and their typed characters sit in the JSON string value of "text". The
# loop never gives characters back, so a long value needs no deep stack.
PASSWORD_TEXT_PATTERN = r'("text"\s*:\s*")(?:[^"\\]|\\.)*+(")'


PATTERNS = (EMAIL_PATTERN, TOKEN_PATTERN, CARD_PATTERN)


def redact_payload(payload: Column, patterns: Sequence[str] = PATTERNS) -> Column:
    """The payload with passwords and all matches of `patterns` masked; NULL stays NULL.

    Pass `(*PATTERNS, own)` to mask more than e-mail addresses, tokens and card numbers. Patterns are Java regular
    expressions and run one after the other; one that matches the mask itself would be applied to it again.
    """
    masked_password = F.when(
        payload.contains(PASSWORD_MARKER),
        F.regexp_replace(payload, F.lit(PASSWORD_TEXT_PATTERN), F.lit("$1" + MASK + "$2")),
    ).otherwise(payload)
    out = masked_password
    for pattern in patterns:
        replaced = F.regexp_replace(out, F.lit(pattern), F.lit(MASK))
        guard = GUARDS.get(pattern)
        out = replaced if guard is None else F.when(out.contains(guard), replaced).otherwise(out)
    return out
