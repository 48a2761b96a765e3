"""DataFrame -> DataFrame transformations over trips and weather."""
