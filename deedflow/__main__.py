from deedflow.cli import main

main()
