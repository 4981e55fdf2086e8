"""DataFrame-to-DataFrame operators: routing, reports, audits, sequencing and batching."""
