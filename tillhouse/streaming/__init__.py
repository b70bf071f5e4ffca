"""Structured Streaming jobs that update tables incrementally as files arrive."""

from tillhouse.streaming.daily import (
    current_daily_totals,
    start_daily_totals,
    stream_daily_channel_sales,
)
from tillhouse.streaming.ingest import start_chunk_ingest, stream_sales_chunk_ingest

__all__ = [
    "current_daily_totals",
    "start_chunk_ingest",
    "start_daily_totals",
    "stream_daily_channel_sales",
    "stream_sales_chunk_ingest",
]
