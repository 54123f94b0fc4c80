"""Dashboard metrics and alert, trend and risk analytics computed from the warehouse tables."""
