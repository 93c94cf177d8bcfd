"""The property-sales warehouse declared on top of the operators, plus its reports."""
