"""The four key performance indicators, and the report tables behind their charts."""
