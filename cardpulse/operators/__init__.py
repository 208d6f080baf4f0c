"""DataFrame operators: validation, de-duplication, windows and the four
fraud rules, merchant monitoring, alert union and reports."""
