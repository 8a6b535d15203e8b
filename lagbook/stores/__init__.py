"""Results persisted between runs, and the steps that load, merge and refresh them."""
