"""DataFrame-to-DataFrame steps of discovery, planning, report extraction, summaries and analyses."""
