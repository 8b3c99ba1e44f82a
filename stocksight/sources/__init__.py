"""Sources and sinks: input tables, masters, the paged API scan, landing and raw layers."""
