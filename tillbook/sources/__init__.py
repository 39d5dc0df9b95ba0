"""Reading inputs: named tables, current deliveries, landing files, the dictionary."""
