"""Column-level helpers shared by all jobs."""

from watchtower.functions.keys import user_key, nfc
from watchtower.functions.time import epoch_millis_to_ts, is_epoch_millis_text

__all__ = ["user_key", "nfc", "epoch_millis_to_ts", "is_epoch_millis_text"]
