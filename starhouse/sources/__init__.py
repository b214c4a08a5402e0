"""Sources and sinks: raw extracts, the landed sales feed and the warehouse catalog."""
