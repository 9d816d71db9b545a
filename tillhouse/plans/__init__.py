"""Multi-step jobs that write to a warehouse directory. Each is safe to rerun after an interruption."""
