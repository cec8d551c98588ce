"""Output sinks. Sinks never delete or overwrite existing data."""
