"""Incremental processing of the step log."""

from .step_stream import StepLogStream, live_run_status, step_activity_windows, steps_stream_ingest

__all__ = ["StepLogStream", "live_run_status", "step_activity_windows", "steps_stream_ingest"]
