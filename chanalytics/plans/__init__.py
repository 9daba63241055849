"""The staging model, marts and reports, composed as lazy DataFrame plans."""
