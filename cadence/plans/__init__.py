"""Result plans: marts, reports and checks built from the operators."""
