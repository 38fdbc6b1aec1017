"""Pattern mining and predictive models for sales data. All results are deterministic."""
