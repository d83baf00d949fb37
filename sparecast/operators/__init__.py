"""DataFrame operators on long tables; series keys and time columns are arguments."""
