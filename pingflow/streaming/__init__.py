"""Daily results kept current while ping files keep arriving."""

from pingflow.streaming.live import DAILY_STREAM_JOBS, StreamJob, run_daily_stream

__all__ = ["DAILY_STREAM_JOBS", "StreamJob", "run_daily_stream"]
