"""Jobs that clean the help desk and portal exports and publish the marts."""
