"""Reading landed topic tables, stored state tables, raw log files and topic streams."""
