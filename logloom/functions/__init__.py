"""Column expressions shared by the record parsers and reports. All run inside the JVM."""

from logloom.functions.text import CONTROL_CHARS, WHITESPACE_RUN, split_fields, tokens, trim_control
from logloom.functions.numbers import decimal_number, strict_int, strict_long
from logloom.functions.times import event_time, order_time
from logloom.functions.network import ipv4_to_long

__all__ = [
    "CONTROL_CHARS", "WHITESPACE_RUN", "split_fields", "tokens", "trim_control",
    "decimal_number", "strict_int", "strict_long", "event_time", "order_time", "ipv4_to_long",
]
