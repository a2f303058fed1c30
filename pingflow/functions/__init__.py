"""Column expressions shared by the operators."""

from pingflow.functions.clock import clock_epoch, day_start_epoch, partition_day
from pingflow.functions.zones import (
    bare_key,
    block_key,
    five_char_key,
    full_key,
    underscore_key,
    zone_key,
)

__all__ = [
    "bare_key",
    "block_key",
    "clock_epoch",
    "day_start_epoch",
    "five_char_key",
    "full_key",
    "partition_day",
    "underscore_key",
    "zone_key",
]
