"""Readers for the delivery, settings, allow-list and legacy landing tables."""

from bronzeflow.sources.tables import (
    Tables,
    read_allowlist,
    read_later_allowlist,
    read_later_subscriptions,
    read_legacy_records,
    read_message_stream,
    read_messages,
    read_subscriptions,
)

__all__ = [
    "Tables",
    "read_allowlist",
    "read_later_allowlist",
    "read_later_subscriptions",
    "read_legacy_records",
    "read_message_stream",
    "read_messages",
    "read_subscriptions",
]
