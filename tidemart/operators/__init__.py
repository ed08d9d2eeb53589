"""Pure ``DataFrame -> DataFrame`` steps of the warehouse, shared by batch and streaming."""
