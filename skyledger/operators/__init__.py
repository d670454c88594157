"""DataFrame -> DataFrame operators of the flight platform."""
