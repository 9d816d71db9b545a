"""The star schema: five dimensions, the sales fact table, customer history and their storage."""
