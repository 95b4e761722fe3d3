"""Change processing, constraint validation and reporting for the employee table."""
