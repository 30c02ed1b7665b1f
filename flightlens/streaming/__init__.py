"""Structured Streaming jobs over landing raw on-time lines."""

from flightlens.streaming.lines import LineStreamJob, line_stream
from flightlens.streaming.sessions import delivery_sessions, start_delivery_sessions
from flightlens.streaming.watermark import daily_traffic_watermarked, start_daily_traffic

__all__ = ["LineStreamJob", "daily_traffic_watermarked", "delivery_sessions", "line_stream",
           "start_daily_traffic", "start_delivery_sessions"]
