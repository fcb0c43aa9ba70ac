"""Jobs that label, audit, store and repair historical reports."""
