"""Parsers for message ids, ``<device>-<epoch ms>-<kind>``. All return null for a malformed id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MESSAGE_ID_PATTERN = r"(?s)\A(.+)-([0-9]+)-([a-z]+)\z"


def id_time(msgid_col: str) -> Column:
    """Extract the device timestamp. An id whose timestamp overflows a long is malformed."""
    return F.regexp_extract(msgid_col, _MESSAGE_ID_PATTERN, 2).try_cast("long")


def extract_device_id(msgid_col: str) -> Column:
    """Extract the device id, which may itself contain hyphens."""
    return F.when(
        id_time(msgid_col).isNotNull(),
        F.regexp_extract(msgid_col, _MESSAGE_ID_PATTERN, 1),
    )


def extract_message_kind(msgid_col: str) -> Column:
    """Extract the message kind, which consists of lowercase ASCII letters."""
    return F.when(id_time(msgid_col).isNotNull(), F.substring_index(msgid_col, "-", -1))
