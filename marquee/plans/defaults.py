"""Default parameters of the daily jobs."""

DEFAULT_AS_OF = "2025-06-14"
DEFAULT_FILMS = ("星河彼岸",)
DEFAULT_HISTORY_AS_OF = "2025-05-30"
