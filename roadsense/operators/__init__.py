"""DataFrame-to-DataFrame operators: detectors, ingest, alert parsing and fleet reports."""
