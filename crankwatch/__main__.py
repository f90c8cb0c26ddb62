from crankwatch.cli import main

main()
