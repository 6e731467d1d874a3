"""KPI distribution analysis to inform band selection."""
