"""Data quality: constraint audits, quarantine, dimension drift detection and entity resolution."""
