SELECT n, r FROM ($correlation_test)
