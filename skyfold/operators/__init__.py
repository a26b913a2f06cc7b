"""DataFrame -> DataFrame operators over observations, history and the monitor log."""
