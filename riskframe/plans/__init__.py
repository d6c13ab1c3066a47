"""Multi-step jobs that write their results to a workspace and are safe to rerun."""
