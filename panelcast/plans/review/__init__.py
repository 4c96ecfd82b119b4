"""Tables for manual review before a report is delivered."""
