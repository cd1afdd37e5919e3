"""Feature jobs built from the operators, one module per clinical area."""
