"""DataFrame -> DataFrame operators of the order pipeline and its reports."""
