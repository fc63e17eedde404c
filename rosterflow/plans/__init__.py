"""End-to-end jobs built from the operators: history, current, outputs, reports and checks."""
