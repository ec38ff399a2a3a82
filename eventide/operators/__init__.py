"""DataFrame-to-DataFrame operators: hot-key-safe running scans, two-stage
sequence patterns, dwell time, tumbling windows, routing and watermark checks."""
