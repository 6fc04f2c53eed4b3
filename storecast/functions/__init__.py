"""Column functions: time conversions, numeric coercion, fingerprints, names."""

from storecast.functions.hashing import record_hash
from storecast.functions.numeric import round_half_away_to_long, text_to_long_strict
from storecast.functions.time import (
    date_spine,
    epoch_nanos_to_ntz,
    epoch_seconds_to_ntz,
    run_stamp,
    timestamp_text,
    to_whole_second_ntz,
)

__all__ = [
    "epoch_nanos_to_ntz",
    "epoch_seconds_to_ntz",
    "record_hash",
    "round_half_away_to_long",
    "run_stamp",
    "text_to_long_strict",
    "timestamp_text",
    "to_whole_second_ntz",
]
