"""DataFrame -> DataFrame operators of the trip model, marts, reports and checks."""
