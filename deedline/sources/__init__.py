"""Sources: the capture store tables and the crawler's plain files."""

from deedline.sources.files import (
    read_blobs,
    read_captures,
    read_json_records,
    read_key_list,
    read_manifest,
    read_parcel_roll,
    read_records,
)
from deedline.sources.tables import Tables

__all__ = [
    "Tables",
    "read_blobs",
    "read_captures",
    "read_json_records",
    "read_key_list",
    "read_manifest",
    "read_parcel_roll",
    "read_records",
]
