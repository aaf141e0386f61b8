"""DataFrame-to-DataFrame operators of the employee job and its reports."""
