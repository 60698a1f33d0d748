"""Sales, customer, product and shipping reports."""
