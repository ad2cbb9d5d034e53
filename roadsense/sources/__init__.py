"""Readers and writers for the telemetry, ingest, device and alert tables and topics."""

from roadsense.sources.tables import (
    read_agent_configs,
    read_alert_records,
    read_device_records,
    read_ingest_payloads,
    read_stored_alerts,
    read_stored_signals,
    read_table,
    read_telemetry,
)
from roadsense.sources.store import TableStore

__all__ = [
    "TableStore",
    "read_agent_configs",
    "read_alert_records",
    "read_device_records",
    "read_ingest_payloads",
    "read_stored_alerts",
    "read_stored_signals",
    "read_table",
    "read_telemetry",
]
