"""Column-level helpers: text tag parsing, change types and key buckets."""

from joinkeep.functions.tags import int_tag, is_int_tag
from joinkeep.functions.changes import (
    INSERT, UPDATE_PREIMAGE, UPDATE_POSTIMAGE, DELETE, change_rank, is_after_image,
)
from joinkeep.functions.buckets import bucket_of

__all__ = [
    "int_tag", "is_int_tag", "INSERT", "UPDATE_PREIMAGE", "UPDATE_POSTIMAGE", "DELETE",
    "change_rank", "is_after_image", "bucket_of",
]
