"""Order schema loading and revenue reporting."""
