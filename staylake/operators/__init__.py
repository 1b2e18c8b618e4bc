"""DataFrame -> DataFrame operators of the rental data model."""
