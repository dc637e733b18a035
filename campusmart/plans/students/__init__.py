"""Student analytics: status history, academic progress, cohort outcomes and registrar reports."""
