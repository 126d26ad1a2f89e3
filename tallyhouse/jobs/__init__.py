"""Jobs that write output. All are idempotent and safe to restart after an interruption."""
