"""Warehouse jobs and analyses that apply the operators to the creature catalogue."""
