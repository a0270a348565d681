"""DataFrame-to-DataFrame operators. Inputs are tables of raw lines (``line_id``, ``value``) or
parsed records; nothing here collects data to the driver."""
