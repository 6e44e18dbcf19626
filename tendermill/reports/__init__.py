"""Dashboard reports. Each report is a function that takes warehouse models and returns a DataFrame."""
