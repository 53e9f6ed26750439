"""Pipeline jobs. They take DataFrames and tables, so they are independent of the data source."""
