"""DataFrame -> DataFrame operators over raw records and cleaned plays."""
