"""Column expressions for cleaning call records and text."""

from switchboard.functions.cleaning import (
    KNOWN_TYPES, ORIGINATING_TYPES, SMS_TYPES, VOICE_TYPES, charge_date,
    charge_day_text, duration_is_decimal, duration_seconds, hour_value,
    numeric_key, own_side, service_type, total_seconds)
from switchboard.functions.text import fold_name, fold_name_text, tokens

__all__ = [
    "KNOWN_TYPES", "ORIGINATING_TYPES", "SMS_TYPES", "VOICE_TYPES",
    "charge_date", "charge_day_text", "duration_is_decimal",
    "duration_seconds", "fold_name", "fold_name_text", "hour_value",
    "numeric_key", "own_side", "service_type", "tokens", "total_seconds",
]
