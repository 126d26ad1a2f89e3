"""The star schema: five dimensions, five fact tables and the underlying business records."""
